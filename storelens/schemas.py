"""Table schemas, file layouts and field names.

Warehouse columns are English.  Messages and some uploaded files use French
field names; ``FIELD_ALIASES`` maps each French name to its English one.
"""

from __future__ import annotations

# Warehouse tables: (column, Spark SQL type) in file column order.
WAREHOUSE_SCHEMAS = {
    "clients": [("client_id", "string"), ("last_name", "string"), ("first_name", "string"),
                ("email", "string"), ("age", "double"), ("gender", "string"),
                ("country", "string"), ("city", "string"), ("phone", "string"),
                ("registration_date", "timestamp"), ("segment", "string")],
    "products": [("product_id", "string"), ("product_name", "string"), ("category", "string"),
                 ("unit_price", "double"), ("stock", "bigint")],
    "orders": [("order_id", "string"), ("client_id", "string"), ("order_date", "timestamp"),
               ("status", "string"), ("payment_method", "string"), ("region", "string"),
               ("total_amount", "double")],
    "order_items": [("item_id", "string"), ("order_id", "string"), ("product_id", "string"),
                    ("quantity", "double"), ("unit_price", "double")],
    "incidents": [("incident_id", "string"), ("client_id", "string"),
                  ("report_date", "timestamp"), ("category", "string"), ("order_id", "string"),
                  ("status", "string"), ("priority", "string"),
                  ("resolution_time_h", "double")],
    "page_views": [("session_id", "string"), ("client_id", "string"), ("page", "string"),
                   ("event_datetime", "timestamp"), ("duration_seconds", "double"),
                   ("device", "string"), ("browser", "string"), ("traffic_source", "string")],
}

# Source table of each warehouse table in the shop's raw export.
RAW_TABLE_OF = {
    "clients": "shop_clients", "products": "catalog", "orders": "shop_orders",
    "order_items": "order_lines", "incidents": "incidents", "page_views": "page_views",
}


def ddl(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS[table])


# French message and file field names and their English equivalents.
FIELD_ALIASES = {
    "date_commande": "order_date", "mode_paiement": "payment_method",
    "nom": "last_name", "prenom": "first_name", "sexe": "gender", "pays": "country",
    "date_inscription": "registration_date",
    "date_signalement": "report_date", "categorie": "category", "statut": "status",
    "niveau_priorite": "priority",
    "date_heure": "event_datetime", "duree_seconde": "duration_seconds",
    "appareil": "device", "navigateur": "browser",
}

# Positional CSV layouts of the per-entity record files (French headers).
ENTITY_CSV_LAYOUTS = {
    "clients": ["client_id", "nom", "prenom", "email", "age", "sexe", "pays",
                "date_inscription"],
    "orders": ["order_id", "client_id", "date_commande", "total_amount", "status",
               "mode_paiement"],
    "incidents": ["incident_id", "client_id", "date_signalement", "categorie", "description",
                  "statut", "niveau_priorite"],
    "page_views": ["session_id", "client_id", "page", "date_heure", "duree_seconde",
                   "appareil", "navigateur"],
}

# Columns of the order export CSV handled by the batch order ETL.
ORDER_EXPORT_COLUMNS = ["id", "client_id", "status", "total_amount", "order_date", "created_at"]

# Clean-table uploads: base file name -> warehouse table.
CLEAN_UPLOAD_ROUTES = {f"{t}_clean.csv": t for t in WAREHOUSE_SCHEMAS}
