"""Splitting bodies of back-to-back JSON objects, ``{...}{...}``.

Spark's JSON reader stops after the first object of such a body, and a plain
split on ``}{`` breaks strings that contain it.  A possessive regular
expression walks the body one object at a time, treating quoted strings
(with their escapes) as opaque, and marks each boundary where a closing
brace outside a string is followed by an opening one.  Marked bodies are
then split on the mark, so the whole job is a JVM column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One top-level object followed by optional white space and the next '{'.
OBJECT_BOUNDARY = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\s*\{))*+\})\s*(?=\{)'
# Record separator: never appears raw inside valid JSON text.
_MARK = "\u001e"
_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"


def strip_json_space(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_SPACE, "")


def split_objects(body: Column) -> Column:
    """Array of the top-level objects (and any trailing fragment) of ``body``, in order.

    Each element is the exact text without surrounding white space; an empty
    or all-white-space body gives an empty array.
    """
    marked = F.regexp_replace(body, OBJECT_BOUNDARY, "$1" + _MARK)
    parts = F.transform(F.split(marked, _MARK), strip_json_space)
    return F.filter(parts, lambda p: p != F.lit(""))
