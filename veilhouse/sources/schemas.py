"""Fixed schemas of the control, identity and purchasing tables."""

# The free-text fields of a table request: five for loads, three for purges.
RULE_FIELDS = (
    "time_filter",
    "other_filter",
    "parent_table",
    "join_condition",
    "parent_filter",
    "delete_parent_filter",
    "delete_time_filter",
    "delete_filter",
)

CONTROL_TABLES = {
    "table_requests": f"""
        use_case string, source_system string, source_schema string, table_name string, source_table string,
        {", ".join(f"{field} string" for field in RULE_FIELDS)}""",
    "column_policies": """
        source_system string, table_name string, source_table string, target_table string,
        column_name string, column_pos int, is_key string, not_required string, mask_class int""",
    "source_systems": """
        source_system string, source_schema string,
        prefixed_names int, has_delta int, has_timezone int, has_filter int,
        anon_tables array<string>, landed_tables array<string>,
        published_objects array<struct<use_case string, object_name string, object_type string>>""",
    "run_log": """
        entry_no bigint, run_id string, entry string, step_list string, use_case string, system_list string,
        table_list string, step_id string, source_system string, logged_at string""",
    "purge_scripts": "script_no bigint, source_system string, table_name string, delete_filter string",
    "client_zones": """
        source_system string, client string, default_tzone string,
        zones array<struct<tzone string, zone_rule string, dst_rule string>>,
        zone_offsets array<struct<zone_rule string, utc_sign string, utc_diff string>>,
        dst_rules array<struct<dst_rule string, dst_diff string>>,
        dst_versions array<struct<
            dst_rule string, year_from string,
            month_from string, weekday_from string, week_from string, time_from string,
            month_to string, weekday_to string, week_to string, time_to string>>""",
}

_DOCUMENT_SCHEMA = """
    doc_id bigint, source_system string, client string, doc_type string, company_code string,
    fiscal_year string, doc_date date, created_by string, status string, changed_by string, note string,
    approved_by string, vendor_no string, amount decimal(15,2), ref_doc_id bigint, ext_ref string,
    terminal string, change_ts timestamp_ntz"""

DATA_TABLES = {
    "doc_headers": _DOCUMENT_SCHEMA,
    "doc_lines": """
        doc_id bigint, source_system string, client_no string, line_no bigint, material string, plant string,
        requested_by string, quantity decimal(13,3), net_value decimal(15,2), line_text string,
        delivery_date date, received_by string, shipper_no string, deletion_flag string, bin_code string""",
    "user_accounts": "user_id string, source_system string, client string, user_type string, tzone string",
    "user_org": """
        user_id string, source_system string, client string, addr_no string, person_no string,
        cost_center string""",
    "departments": """
        person_no string, source_system string, client string, addr_no string, addr_version string,
        department string""",
    "bot_list": "bot_user_id string",
}

_FEED_METADATA_SCHEMA = "dml_flag string, arrived_ts timestamp_ntz"

FIXED_SCHEMAS = {
    **CONTROL_TABLES,
    **DATA_TABLES,
    "doc_history": f"change_seq bigint, {_DOCUMENT_SCHEMA}, {_FEED_METADATA_SCHEMA}",
    "line_history": f"change_seq bigint, {DATA_TABLES['doc_lines']}, change_ts timestamp_ntz, {_FEED_METADATA_SCHEMA}",
}

DOCUMENT_KEY = ("source_system", "client", "doc_id")
