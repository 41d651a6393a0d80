-- The records of the customer system that have a time and name a registered customer.
WITH numbered AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(customerid, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
                    AS DECIMAL(38, 10)) AS number
    FROM crm_records
)
SELECT TRY_CAST(number AS BIGINT) AS customer_id, changed_at, record_id, account_type, country,
       is_deleted IS NOT TRUE AS is_live
FROM numbered
WHERE changed_at IS NOT NULL AND number = floor(number) AND TRY_CAST(number AS BIGINT) <> 0
