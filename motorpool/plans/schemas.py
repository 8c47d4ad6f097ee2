"""Schemas of the stored reports, used to read them back with fixed types."""

from motorpool.sources.schema import flat_schema

GROWTH_SCHEMA = flat_schema(
    "month_only date, revenue_sum double, previous_month_revenue double, growth_rate double"
)

UTILIZATION_SCHEMA = flat_schema(
    "created_date date, vehicle_id bigint, vehicle_name string, license_plate_number string, "
    "location_name string, available_utilization_hours double, idle_in_yard_hrs double, "
    "on_rent_hrs double, replacement_hrs double, drive_car_hrs double, cleaning_hrs double, "
    "relocation_hrs double, transit_hrs double, panelshop_hrs double, maintenance_hrs double, "
    "pending_hrs double, overdue_hrs double, utilization_pct string, "
    "drive_car_utilization_pct string, ops_utilization_pct string, idle_utilization_pct string"
)

ENRICHED_SCHEMA = flat_schema(
    "location_id bigint, vehicle_id bigint, vehicle_name string, license_plate_number string, "
    "status_vehicle string, location_id_vehicle bigint, created_at_vehicle timestamp, "
    "updated_at_vehicle timestamp, deleted_at_vehicle timestamp, history_id bigint, "
    "status_vehicle_history string, start_time_vehicle_history timestamp, "
    "end_time_vehicle_history timestamp, created_at_vehicle_history timestamp, "
    "updated_at_vehicle_history timestamp, deleted_at_vehicle_history timestamp, "
    "location_name string, latitude double, longitude double, created_at_location timestamp, "
    "updated_at_location timestamp, deleted_at_location timestamp"
)
