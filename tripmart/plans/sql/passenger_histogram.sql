-- uses: bus_clean
WITH ranged AS (
    SELECT passengers, lowest - 0.5 * (lowest = highest)::INT AS lo, highest + 0.5 * (lowest = highest)::INT AS hi
    FROM (SELECT passengers, min(passengers) OVER () AS lowest, max(passengers) OVER () AS highest FROM bus_clean)
)
SELECT
    bin_no::INT AS bin_no,
    lo + bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    coalesce(trips, 0) AS trips
FROM (SELECT unnest(range(30)) AS bin_no, lo, hi FROM (SELECT DISTINCT lo, hi FROM ranged))
LEFT JOIN (
    SELECT least(floor(30 * (passengers - lo) / (hi - lo)), 29)::BIGINT AS bin_no, count(*) AS trips FROM ranged GROUP BY 1
) USING (bin_no)
