-- uses: changes, account_facts
SELECT event_id, visit_id, account_id AS actor_id,
    last_value(helper_id_after IGNORE NULLS) OVER (PARTITION BY visit_id ORDER BY n)
        AS current_helper_id,
    CASE WHEN bot.name IS NOT NULL THEN bot.name
        WHEN is_admin THEN 'admin'
        WHEN account_facts.helper_id = current_helper_id THEN 'helper'
        ELSE 'other' END AS actor
FROM changes
LEFT JOIN account_facts USING (account_id)
LEFT JOIN lookups bot ON bot.kind = 'bot' AND bot.id = account_id
