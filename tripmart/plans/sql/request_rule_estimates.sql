-- uses: request_intake, demand_thresholds
SELECT
    request_id,
    transport_mode,
    predicted_demand,
    CASE
        WHEN predicted_demand < (SELECT low_threshold FROM demand_thresholds) THEN 'Low'
        WHEN predicted_demand > (SELECT high_threshold FROM demand_thresholds) THEN 'High'
        ELSE 'Medium'
    END AS demand_category,
    ceil(predicted_demand / vehicle_capacity)::BIGINT AS recommended_vehicles,
    least(100 * predicted_demand / greatest(1, capacity), 100) AS occupancy_expected_pct,
    predicted_demand * fare_per_passenger AS estimated_revenue
FROM (
    SELECT
        *,
        (CASE transport_mode WHEN 'Bus' THEN 0.70 WHEN 'Rail' THEN 0.75 ELSE 0.82 END)::DOUBLE AS usual_load,
        CASE WHEN is_holiday = 1 OR isodow(trip_date) >= 6 THEN 12 ELSE 0 END AS boost,
        greatest(round_even(capacity * usual_load + boost - fare_per_passenger / 150, 0), 1)::BIGINT AS predicted_demand
    FROM request_intake
)
