-- include: _order_ctes
, days AS (SELECT DISTINCT customer_id, CAST(purchase_ts AS DATE) AS d FROM cur
           WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL)
, firsts AS (SELECT customer_id, min(d) AS f FROM days GROUP BY 1)
SELECT d AS purchase_date, count(*) AS customers, count(*) FILTER (WHERE d = f) AS new_customers,
       count(*) FILTER (WHERE d <> f) AS returning_customers
FROM days JOIN firsts USING (customer_id) GROUP BY 1
