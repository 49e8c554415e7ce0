SELECT issue_id,
    map_from_entries(list((field, joined_values) ORDER BY field)) AS field_values,
    map_from_entries(list((field, joined_names) ORDER BY field)) AS field_names,
    sum(n)::BIGINT AS active_rows
FROM (
    SELECT issue_id, trim(field_id, ' ') AS field, count(*) AS n,
        coalesce(string_agg(value, ' | ' ORDER BY value), '') AS joined_values,
        coalesce(string_agg(o.name, ' | ' ORDER BY value), '') AS joined_names
    FROM issue_field_history
    LEFT JOIN lookups o ON o.kind = 'field_option' AND o.id = value
    WHERE is_active
    GROUP BY ALL
)
GROUP BY issue_id
