SELECT a.column_name AS column_x, b.column_name AS column_y, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'nan') AS correlation
FROM figure_cells a JOIN figure_cells b USING (id)
GROUP BY ALL
