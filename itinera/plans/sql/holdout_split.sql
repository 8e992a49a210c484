SELECT min(period) FILTER (split = 'test') AS cutoff,
       min(period) FILTER (split = 'train') AS train_start, max(period) FILTER (split = 'train') AS train_end,
       min(period) FILTER (split = 'test') AS test_start, max(period) FILTER (split = 'test') AS test_end,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       count(DISTINCT country) FILTER (split = 'train') AS countries_train,
       count(DISTINCT country) FILTER (split = 'test') AS countries_test
FROM split_rows
