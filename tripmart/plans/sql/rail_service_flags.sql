-- uses: rail_distinct
SELECT
    row_id,
    ('1A' IN coaches)::INT AS has_1a,
    ('2A' IN coaches)::INT AS has_2a,
    ('3A' IN coaches)::INT AS has_3a,
    ('SL' IN coaches)::INT AS has_sl,
    ('GN' IN coaches)::INT AS has_gn,
    len(coaches)::INT AS num_classes,
    (len(string_split(coalesce(intermediate_stops, ''), '|')) - 1)::INT AS num_intermediate_stops,
    (running LIKE '%mon%')::INT AS runs_mon,
    (running LIKE '%tue%')::INT AS runs_tue,
    (running LIKE '%wed%')::INT AS runs_wed,
    (running LIKE '%thu%')::INT AS runs_thu,
    (running LIKE '%fri%')::INT AS runs_fri,
    (running LIKE '%sat%')::INT AS runs_sat,
    (running LIKE '%sun%')::INT AS runs_sun,
    greatest(runs_mon, runs_tue, runs_wed, runs_thu, runs_fri) AS runs_weekday,
    greatest(runs_sat, runs_sun) AS runs_weekend,
    least(runs_mon, runs_tue, runs_wed, runs_thu, runs_fri, runs_sat, runs_sun) AS runs_daily
FROM (
    SELECT
        *,
        [$trim(piece) FOR piece IN string_split(coalesce(nullif(classes, ''), 'GN'), ',')] AS coaches,
        lower(coalesce(days_of_week, '')) AS running
    FROM rail_distinct
)
