"""Feature columns of the demand models. Occupancy, revenue and fuel are post-trip data, excluded to avoid leakage."""

TARGET = "passengers"
TRIP_KEY = ("transport_mode", "row_id")
ROUTE_KEY = ("transport_mode", "route")

SUPPLY_FEATURES = (
    "capacity",
    "distance_km",
    "fare_per_passenger",
    "transport_mode_encoded",
)
CALENDAR_FEATURES = (
    "year",
    "month_num",
    "day_num",
    "dow",
    "is_weekend",
    "quarter",
    "week_of_year",
    "is_holiday",
)
WINDOW_FEATURES = (
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_mean_14",
    "rolling_max_7",
    "rolling_min_7",
    "rolling_std_7",
)
MEAN_FEATURES = (
    "route_hist_mean",
    "modetype_hist_mean",
    "route_month_mean",
    "route_modetype_mean",
)
HISTORY_FEATURES = (*WINDOW_FEATURES, *MEAN_FEATURES)
# Maps each categorical column to its label-encoded feature column.
ENCODED_FEATURES = {
    "route": "route_encoded",
    "mode_type": "mode_type_encoded",
    "operator": "operator_encoded",
}

FEATURES = (
    *SUPPLY_FEATURES,
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
    *ENCODED_FEATURES.values(),
)

FEATURE_DESCRIPTIONS = {
    "capacity": "Seats offered",
    "distance_km": "Length of the trip",
    "fare_per_passenger": "Fare",
    "transport_mode_encoded": "Bus, rail or air",
    "year": "Year",
    "month_num": "Month",
    "day_num": "Day of the month",
    "dow": "Weekday",
    "is_weekend": "Falls on a weekend",
    "quarter": "Quarter",
    "week_of_year": "Calendar week",
    "is_holiday": "Falls on a holiday",
    "lag_1": "Demand on the route's previous trip",
    "lag_7": "Demand on the route seven trips earlier",
    "rolling_mean_7": "Mean of the route's last 7 trips",
    "rolling_mean_14": "Mean of the route's last 14 trips",
    "rolling_max_7": "Fullest of the route's last 7 trips",
    "rolling_min_7": "Emptiest of the route's last 7 trips",
    "rolling_std_7": "Variation among the route's last 7 trips",
    "route_hist_mean": "The route's mean so far",
    "modetype_hist_mean": "The service type's mean so far",
    "route_month_mean": "The route's mean so far in this month of the year",
    "route_modetype_mean": "The route's mean so far for this service type",
    "route_encoded": "Which route",
    "mode_type_encoded": "Which service type",
    "operator_encoded": "Which depot, train or airline",
}
