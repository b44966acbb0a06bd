-- The spellings of ids that have several, with the most frequent one.
WITH counted AS (
    SELECT id_column, spelling, normal_form, count(*) AS n_rows
    FROM spellings JOIN normal_forms USING (spelling) GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (
    PARTITION BY id_column, normal_form ORDER BY n_rows DESC, spelling) AS preferred
FROM counted QUALIFY count(*) OVER (PARTITION BY id_column, normal_form) > 1
