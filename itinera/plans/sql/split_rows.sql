-- The modelling rows with the side of the hold-out that each lies on.
SELECT *, CASE WHEN period < (
    SELECT list(period ORDER BY period)[greatest(1, 4 * count(*) // 5) + 1]
    FROM (SELECT DISTINCT period FROM modeling_dataset)
) THEN 'train' ELSE 'test' END AS split
FROM modeling_dataset
