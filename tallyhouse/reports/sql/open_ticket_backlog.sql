WITH tickets AS (
    SELECT issue_type, day AS opens,
        if(status = 'closed', greatest(make_timestamp(epoch_us(updated_at))::DATE, day), NULL)
            AS closes,
        unnest((SELECT list(day) FROM calendar)) AS report_date
    FROM loaded_tickets
)
SELECT report_date, issue_type, count(*) FILTER (opens = report_date) AS opened_cnt,
    count(*) FILTER (closes = report_date) AS closed_cnt,
    count(*) FILTER (opens <= report_date AND coalesce(closes > report_date, true)) AS backlog_cnt
FROM tickets
GROUP BY report_date, issue_type
