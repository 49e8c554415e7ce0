-- The entries of all members' lists of preferred helpers.
SELECT member_id, entry.*
FROM (SELECT id AS member_id, unnest(favorite_helpers) AS entry FROM members)
WHERE entry IS NOT NULL
