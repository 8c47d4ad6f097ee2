"""Status vocabulary of the fleet and the names of report columns."""

# The eleven listed vehicle statuses in report order, each with its hours column.
STATUS_HOURS_COLUMNS = (
    ("YARD", "idle_in_yard_hrs"),
    ("ONRENT", "on_rent_hrs"),
    ("REPLACEMENT", "replacement_hrs"),
    ("DRIVE_CAR", "drive_car_hrs"),
    ("CLEANING", "cleaning_hrs"),
    ("RELOCATION", "relocation_hrs"),
    ("TRANSIT", "transit_hrs"),
    ("PANELSHOP", "panelshop_hrs"),
    ("MAINTENANCE", "maintenance_hrs"),
    ("PENDING", "pending_hrs"),
    ("OVERDUE", "overdue_hrs"),
)

LISTED_STATUSES = tuple(status for status, _ in STATUS_HOURS_COLUMNS)

# Status groups behind the four utilization ratios.
RENT_STATUSES = ("ONRENT", "REPLACEMENT", "OVERDUE")
DRIVE_STATUSES = ("DRIVE_CAR",)
OPS_STATUSES = ("CLEANING", "RELOCATION", "TRANSIT", "PANELSHOP", "MAINTENANCE", "PENDING")
IDLE_STATUSES = ("YARD",)

# Ratio column and the statuses whose hours it counts, in report order.
RATIO_GROUPS = (
    ("utilization_pct", RENT_STATUSES),
    ("drive_car_utilization_pct", DRIVE_STATUSES),
    ("ops_utilization_pct", OPS_STATUSES),
    ("idle_utilization_pct", IDLE_STATUSES),
)

REPORT_KEYS = (
    "created_date",
    "vehicle_id",
    "vehicle_name",
    "license_plate_number",
    "location_name",
)

HOURS_COLUMNS = ("available_utilization_hours",) + tuple(c for _, c in STATUS_HOURS_COLUMNS)
RATIO_COLUMNS = tuple(name for name, _ in RATIO_GROUPS)
REPORT_COLUMNS = REPORT_KEYS + HOURS_COLUMNS + RATIO_COLUMNS
