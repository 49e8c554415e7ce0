WITH days AS (
    SELECT unnest(generate_series(min(scheduled_for)::DATE, max(scheduled_for)::DATE,
        INTERVAL 1 DAY))::DATE AS date
    FROM visits
)
SELECT date, date_trunc('week', date)::DATE AS week_date,
    date_trunc('month', date)::DATE AS month_date,
    date_trunc('quarter', date)::DATE AS quarter_date, date_trunc('year', date)::DATE AS year_date,
    day(date) AS day_of_month, strftime(date, '%a') AS day_of_week, week(date) AS week_of_year,
    month(date) AS month, strftime(date, '%b') AS month_name, quarter(date) AS quarter,
    year(date) AS year, count(id) AS booked_visits,
    count(*) FILTER (state IN ('completed', 'reviewed')) AS completed_visits,
    count(*) FILTER (state = 'cancelled') AS cancelled_visits
FROM days
LEFT JOIN visits ON scheduled_for::DATE = date
GROUP BY date
