-- uses: member_status_daily, visit_event_union, connections, tickets_wide
SELECT date, date_trunc('week', date)::DATE AS week_date, date_trunc('month', date)::DATE AS month_date,
    date_trunc('quarter', date)::DATE AS quarter_date, date_trunc('year', date)::DATE AS year_date,
    day(date) AS day_of_month, strftime(date, '%a') AS day_of_week, week(date) AS week_of_year,
    month(date) AS month, strftime(date, '%b') AS month_name, quarter(date) AS quarter,
    year(date) AS year,
    (SELECT count(*) FROM member_status_daily s
        WHERE s.date = days.date AND eod_state_clean = 'active') AS active_members,
    (SELECT count(DISTINCT visit_id) FROM visit_event_union
        WHERE inserted_at::DATE = days.date) AS visits_with_events,
    (SELECT count(DISTINCT (member_id, helper_id)) FROM connections
        WHERE valid_from::DATE = days.date AND helper_id IS NOT NULL) AS pairs_connected,
    (SELECT count(*) FROM tickets_wide WHERE incident_date_time::DATE = days.date) AS incidents
FROM (SELECT DATE '2010-01-01' + range::INT AS date FROM range(10000)) days
