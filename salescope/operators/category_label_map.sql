SELECT category AS raw_category,
    CASE WHEN nullif(trim(category, ' '), '') IS NULL THEN NULL
         ELSE array_to_string(list_transform(string_split(lower(trim(category, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS clean_category,
    count(*) AS rows
FROM raw_transactions GROUP BY category
