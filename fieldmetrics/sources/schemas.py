"""Declared schemas of the input tables. Timestamps are in local time and coordinates are in degrees."""

_READINGS_SCHEMA = """
    site string, source_file string, date_time string, date_text string, month_text string,
    year_number int, temperature1 double, temperature2 double
"""

SCHEMAS = {
    # One row per sale. ``synced_at`` is when the handheld device's upload reached the database.
    "sale_orders": """
        sale_id bigint, trip_id bigint, customer_id bigint, trans_time timestamp_ntz,
        trans_amount decimal(18,2), synced_at timestamp_ntz
    """,
    # Line items of each sale. Returns have a negative quantity.
    "sale_details": """
        sale_id bigint, material_code string, quantity bigint, sku_trans_amount decimal(18,2)
    """,
    # Empty cylinders collected in each sale.
    "refill_exchanges": "sale_id bigint, material_code string, quantity bigint",
    # Maps materials to size codes, for both the ``product`` list and the exchange ``pool`` list.
    "materials": "material_code string, list_name string, size_code string",
    # Stock loaded onto or unloaded from a vehicle; zero or more rows per trip.
    "stock_movements": "trip_id bigint, from_terminal_id bigint, movement_type int",
    # One row per depot.
    "terminals": "terminal_id bigint, terminal_name string, latitude double, longitude double",
    # One row per trip, with the driver's employee record if there is one.
    "trip_plans": """
        trip_id bigint, vehicle_id bigint, driver_id bigint, first_name string,
        middle_name string, last_name string, payroll_number string, phone_number string
    """,
    # One row per vehicle or placeholder, such as a shop counter. Capacity is in cylinders.
    "vehicles": """
        vehicle_id bigint, vehicle_reg string, vehicle_model string, load_capacity int,
        usage_type string
    """,
    # One row per customer, with route details if the route exists in the route list.
    "outlets": """
        customer_id bigint, customer_name string, contact_person string, contact_number string,
        latitude double, longitude double, route_id bigint, route_name string, region_name string
    """,
    # One row per line of the dashboard export. ``total_sales`` is taken as-is from the export.
    "dashboard_rows": """
        row_no bigint, customer_code string, sales_area_name string, vehicle_reg string,
        refill_6kg bigint, refill_13kg bigint, refill_50kg bigint,
        outright_6kg bigint, outright_13kg bigint, outright_50kg bigint, total_sales bigint
    """,
    # One row per line of the ingested logger files. Timestamps are unparsed; temperatures are in Celsius.
    "sensor_readings": _READINGS_SCHEMA,
    # A second archive in the same format, from additional sites with degrading probes.
    "worn_readings": _READINGS_SCHEMA,
    # One row per uploaded logger file awaiting ingestion, with its full content.
    "logger_files": "file_path string, site string, uploaded_at timestamp_ntz, content string",
}
