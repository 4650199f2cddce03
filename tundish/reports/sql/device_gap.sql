-- uses: journey_steps
SELECT partner_id, step,
       count(*) FILTER (entered AND device = 'mobile') AS mobile_n,
       count(*) FILTER (entered AND device = 'desktop') AS desktop_n,
       count(*) FILTER (passed AND device = 'mobile') * 100 / nullif(mobile_n, 0) AS mobile_pct,
       count(*) FILTER (passed AND device = 'desktop') * 100 / nullif(desktop_n, 0) AS desktop_pct,
       desktop_pct - mobile_pct AS gap_pp, gap_pp * mobile_n / 100 AS mobile_missed
FROM journey_steps
WHERE device IN ('mobile', 'desktop')
GROUP BY 1, 2
