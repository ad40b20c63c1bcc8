"""Token ids of whole texts under a byte-pair vocabulary that never joins words.

The vocabulary's own rules cut a text at white space before merging, so the
ids of a text are the ids of its white-space separated parts, one after the
other.  Parts met before are taken from memory.
"""

from __future__ import annotations

import json
import re

from orderlake.llm.remembered import remembered

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # the vocabulary's word pattern
_PLAIN = re.compile("[a-zß-öø-ÿ]+")  # letters that normalisation leaves as they are
_SPACE = re.compile("[ \n\t]+")


class WordIds(dict):
    """White-space separated parts and their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, remembered: int = 800_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.remembered = self.tokenizer.model, remembered
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        rules = json.loads(definition)
        # The short cut holds for this pipeline of rules only; others use the library's whole path.
        self.known_rules = (
            SPLIT in json.dumps(rules["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\")
            and [n["type"] for n in rules["normalizer"].get("normalizers", [])] == ["NFC", "Replace", "Lowercase"])

    def __missing__(self, part: str) -> bytes:
        word = part.lower().rstrip(".,")
        if not (self.known_rules and _PLAIN.fullmatch(word)):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            found = b"".join(i.to_bytes(4, "little") for i in ids)
        elif word != part:  # capitals, or full stops and commas behind the word
            found = self[word] + (self[part[len(word):]] if len(part) > len(word) else b"")
        else:
            spelt = word if word.isascii() else self.bytes.pre_tokenize_str(word)[0][0]
            found = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(spelt))
        self[part] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; no ids for null, empty or blank texts."""
        if not text:
            return b""
        if len(self) > self.remembered:
            self.clear()
        return b"".join(map(self.__getitem__, _SPACE.split(text)))


def remembered_ids(definition: str) -> WordIds:
    """The parts met by all tasks of one Python worker so far."""
    return remembered(definition, lambda: WordIds(definition))
