"""Declared schemas of the raw tables, as Spark DDL strings.

Ids are BIGINT, money DECIMAL(18,2), times TIMESTAMP_NTZ. Order dates and times
arrive as text and are parsed by :mod:`mealpath.functions.dates`.
"""

RAW_SCHEMAS = {
    "food_orders": (
        "order_id BIGINT, customer_id BIGINT, total_price DECIMAL(18,2), order_status STRING, "
        "delivery_location STRING, order_date STRING, order_time STRING, assigned_agent_id BIGINT"
    ),
    "order_lines": (
        "order_item_id BIGINT, order_id BIGINT, item_id BIGINT, quantity INT, price DECIMAL(18,2)"
    ),
    "deliveries": (
        "delivery_id BIGINT, order_id BIGINT, agent_id BIGINT, status STRING, "
        "pickup_time TIMESTAMP_NTZ, delivery_time TIMESTAMP_NTZ"
    ),
    "order_events": (
        "seq BIGINT, event_time TIMESTAMP_NTZ, order_id BIGINT, event STRING, reason STRING"
    ),
    "cart_entries": (
        "cart_id BIGINT, customer_id BIGINT, item_id BIGINT, quantity INT, price DECIMAL(18,2)"
    ),
    "order_notes": "note_id BIGINT, order_id BIGINT, user_id BIGINT, description STRING",
    "feedback": (
        "feedback_id BIGINT, order_id BIGINT, customer_id BIGINT, rating INT, comment STRING"
    ),
    "app_users": (
        "user_id BIGINT, email STRING, full_name STRING, phone_number STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, last_login TIMESTAMP_NTZ, "
        "is_active BOOLEAN, is_admin BOOLEAN, is_agent BOOLEAN, role_id BIGINT, "
        "delivery_address STRING"
    ),
    "agents": "agent_id BIGINT, name STRING, status STRING",
    "menu_items": (
        "item_id BIGINT, name STRING, description STRING, price DECIMAL(18,2), "
        "category_id BIGINT, available BOOLEAN, image_url STRING, "
        "created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ"
    ),
    "menu_categories": (
        "category_id BIGINT, category_name STRING, description STRING, "
        "created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ"
    ),
    "diet_preferences": (
        "preference_id BIGINT, preference_name STRING, description STRING, "
        "created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ"
    ),
    "item_diets": "item_id BIGINT, preference_id BIGINT",
    "cart_edits": (
        "seq BIGINT, edit_time TIMESTAMP_NTZ, customer_id BIGINT, item_id BIGINT, action STRING, "
        "quantity INT, price DECIMAL(18,2)"
    ),
    "account_requests": (
        "seq BIGINT, request_time TIMESTAMP_NTZ, action STRING, email STRING, full_name STRING, "
        "phone_number STRING, role_id BIGINT"
    ),
    "agent_requests": (
        "seq BIGINT, request_time TIMESTAMP_NTZ, action STRING, order_id BIGINT, agent_id BIGINT, status STRING"
    ),
}

# Re-sent exports repeat whole rows; within these tables rows that share the key
# are exact copies, so one row per key is the deduplicated table.
COPY_KEYS = {
    "food_orders": "order_id",
    "order_lines": "order_item_id",
    "deliveries": "delivery_id",
    "order_events": "seq",
    "order_notes": "note_id",
    "cart_edits": "seq",
    "account_requests": "seq",
    "agent_requests": "seq",
}

# Tables whose first column is a unique key as exported.
PRIMARY_KEYS = {
    "food_orders": "order_id",
    "order_lines": "order_item_id",
    "deliveries": "delivery_id",
    "order_events": "seq",
    "cart_entries": "cart_id",
    "feedback": "feedback_id",
    "app_users": "user_id",
    "agents": "agent_id",
    "menu_items": "item_id",
    "menu_categories": "category_id",
    "diet_preferences": "preference_id",
}

# Roles are a fixed vocabulary of the app: id, name and description.
ROLES = [
    (1, "admin", "Runs the restaurant and its staff"),
    (2, "customer", "Places orders"),
    (3, "agent", "Delivers orders"),
]
ROLES_SCHEMA = "role_id BIGINT, role_name STRING, role_description STRING"

ISSUES_SCHEMA = "issue_id BIGINT, order_id BIGINT, delivery_id BIGINT, issue_type STRING, description STRING"
NOTIFICATIONS_SCHEMA = (
    "notification_id BIGINT, agent_id BIGINT, message STRING, type STRING, "
    "is_read BOOLEAN, created_at TIMESTAMP_NTZ"
)
