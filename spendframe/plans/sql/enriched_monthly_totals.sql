-- over: enriched
-- Spend per month of the posted date and group, from labelled rows as they are.
SELECT strftime(posted_date, '%Y-%m') AS month, category_group,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM enriched WHERE posted_date IS NOT NULL GROUP BY 1, 2
