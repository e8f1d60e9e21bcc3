"""Integrity queries over the consolidated tables: keys, counters, orphans, constraints, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import checks as C
from cutover.operators.load import blocking_references
from cutover.sources.tables import read_table, read_tables

# The twelve tables the consolidation job loads.
CONSOLIDATED_TABLES = [
    "chief_profiles",
    "profile_sources",
    "crm_deals",
    "deal_sources",
    "fin_categories",
    "fin_people",
    "fin_contracts",
    "fin_events",
    "fin_invoices",
    "page_views",
    "audit_versions",
    "lead_webhooks",
]

# Integer id column per table whose id counter is reset after a load.
ID_COLUMNS = {
    "chief_profiles": "id",
    "crm_deals": "id",
    "page_views": "id",
    "audit_versions": "id",
    "lead_webhooks": "inbox_id",
}

# Tables searched for logical foreign keys, and the rules by column name.
ORPHAN_TABLES = [
    "chief_profiles",
    "crm_deals",
    "page_views",
    "lead_webhooks",
    "audit_versions",
    "profile_sources",
    "deal_sources",
]
ORPHAN_RULES = {"chief_id": ("chief_profiles", "id"), "deal_id": ("crm_deals", "pipedrive_id")}

# Declared unique keys: (table, columns, partial-key condition or None).
UNIQUE_KEYS = [
    ("chief_profiles", ["id"], None),
    ("crm_deals", ["id"], None),
    ("crm_deals", ["pipedrive_id"], None),
    ("deal_sources", ["id"], None),
    ("page_views", ["id"], None),
    ("audit_versions", ["id"], None),
    ("fin_categories", ["conta_azul_id"], None),
    ("fin_people", ["conta_azul_id"], None),
    ("fin_contracts", ["conta_azul_id"], None),
    ("fin_events", ["conta_azul_id"], None),
    ("fin_invoices", ["conta_azul_id"], None),
    ("profile_sources", ["source_name", "id"], None),
    ("lead_webhooks", ["inbox_id"], None),
    ("lead_webhooks", ["kind", "cnpj", "person_name", "received_at"], "kind = 'mql_candidate'"),
]

# Declared foreign keys between accounting tables: (child, column, child id, parent, parent column).
FOREIGN_KEYS = [
    ("fin_events", "categoria_uuid", "conta_azul_id", "fin_categories", "conta_azul_id"),
    ("fin_invoices", "contrato_uuid", "conta_azul_id", "fin_contracts", "conta_azul_id"),
    ("fin_contracts", "cliente_uuid", "conta_azul_id", "fin_people", "conta_azul_id"),
]

# All declared foreign keys, also of tables that are loaded apart: (child, column, parent, parent column).
REFERENCES = [
    ("page_views", "chief_id", "chief_profiles", "id"),
    ("page_views", "startup_id", "companies", "id"),
    ("job_ads", "company_id", "companies", "id"),
    ("fin_contracts", "cliente_uuid", "fin_people", "conta_azul_id"),
    ("fin_invoices", "contrato_uuid", "fin_contracts", "conta_azul_id"),
    ("fin_events", "categoria_uuid", "fin_categories", "conta_azul_id"),
]

# Key columns whose duplicates are hard errors after a load, and orphan rules audited then.
AUDIT_UNIQUE = [
    ("chief_profiles", "id"),
    ("crm_deals", "id"),
    ("crm_deals", "pipedrive_id"),
    ("page_views", "id"),
    ("audit_versions", "id"),
]
AUDIT_ORPHANS = [("page_views", "chief_id"), ("lead_webhooks", "deal_id")]


def row_rules() -> dict[str, list[tuple[str, F.Column]]]:
    """Row-level rules (a condition that must hold) for the profile, deal and webhook tables."""
    col = F.col
    return {
        "chief_profiles": [
            ("email_not_null", col("email").isNotNull()),
            ("iqp_range", col("iqp_score").between(0, 100)),
            ("status_length", F.length("status") <= 20),
            ("deleted_flag", col("deleted_at").isNull() | F.coalesce(col("is_deleted"), F.lit(False))),
        ],
        "crm_deals": [
            ("status_enum", col("status").isin("open", "won", "lost", "deleted")),
            ("activities_nonneg", col("activities_count") >= 0),
        ],
        "lead_webhooks": [
            ("kind_enum", col("kind").isin("mql_candidate", "lp_lead", "sales_op")),
            (
                "mql_key",
                (col("kind") != "mql_candidate") | (col("cnpj").isNotNull() & col("person_name").isNotNull()),
            ),
        ],
    }


def key_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next free id of each table with an integer key."""
    return C.key_high_water(read_tables(spark, base_dir, ID_COLUMNS), ID_COLUMNS)


def orphan_rule_parents(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        column: read_table(spark, base_dir, table).select(key)
        for column, (table, key) in ORPHAN_RULES.items()
    }


def orphan_audit(spark: SparkSession, base_dir: str, skip=()) -> DataFrame:
    """Logical orphans per child column, found by column name."""
    tables = read_tables(spark, base_dir, ORPHAN_TABLES)
    return C.orphan_audit(tables, orphan_rule_parents(spark, base_dir), skip)


# Row id column of each table searched for orphans.
ROW_IDS = {
    "chief_profiles": "id",
    "crm_deals": "id",
    "page_views": "id",
    "lead_webhooks": "inbox_id",
    "audit_versions": "id",
    "profile_sources": "id",
    "deal_sources": "id",
}


def orphan_rows(spark: SparkSession, base_dir: str, skip=()) -> DataFrame:
    """The child rows behind each logical-orphan count, for follow-up by the data owners."""
    tables = read_tables(spark, base_dir, ORPHAN_TABLES)
    parents = orphan_rule_parents(spark, base_dir)
    parts = [
        C.orphan_rows(tables[t], t, c, ROW_IDS[t], parents[c])
        for t in ORPHAN_TABLES
        if t not in skip
        for c in tables[t].columns
        if c in parents
    ]
    return C.union_all(parts)


def unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    entries = [(t, cols, F.expr(w) if w else None) for t, cols, w in UNIQUE_KEYS if t in tables]
    return C.unique_check(tables, entries)


def unique_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated values of every declared unique key."""
    names = sorted({t for t, _, _ in UNIQUE_KEYS})
    return unique_keys(read_tables(spark, base_dir, names))


def row_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of each row rule, zero included."""
    parts = [
        C.row_constraint_check(read_table(spark, base_dir, table), table, rules)
        for table, rules in row_rules().items()
    ]
    return C.union_all(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        C.fk_check(tables[child], child, column, child_id, tables[parent], parent_col)
        for child, column, child_id, parent, parent_col in FOREIGN_KEYS
    ]
    return C.union_all(parts)


def fk_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose declared foreign key finds no parent."""
    names = sorted({x for fk in FOREIGN_KEYS for x in (fk[0], fk[3])})
    return foreign_key_violations(read_tables(spark, base_dir, names))


def audit_tables(tables: dict[str, DataFrame], parents: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    rules = [(t, c, parents[c]) for t, c in AUDIT_ORPHANS]
    return C.integrity_audit(tables, AUDIT_UNIQUE, rules, fail=fail)


def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique-key violations (hard) and orphans (audit) after a load; fails on hard findings."""
    names = sorted({t for t, _ in AUDIT_UNIQUE} | {t for t, _ in AUDIT_ORPHANS})
    return audit_tables(read_tables(spark, base_dir, names), orphan_rule_parents(spark, base_dir))


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the twelve tables."""
    return C.table_stats(read_tables(spark, base_dir, CONSOLIDATED_TABLES))


def integrity_findings(tables: dict[str, DataFrame], lag: DataFrame, parents) -> DataFrame:
    """Counter lag, violated unique keys and orphans of ``tables`` in one ordered report with one outcome.

    Rows equal in every column count as one, so redelivered or twice extracted rows
    are no violation of a key.
    """
    unique = unique_keys({name: table.distinct() for name, table in tables.items()})
    keyed = {table for table, _, _ in UNIQUE_KEYS}
    without_key = [name for name in tables if name not in keyed]
    return C.integrity_report(lag, ID_COLUMNS, unique, C.orphan_audit(tables, parents), without_key)


def reload_reference_gate(spark: SparkSession, base_dir: str, loaded=("chief_profiles", "companies", "fin_people", "fin_contracts")) -> DataFrame:
    """Declared keys by which tables outside a load of ``loaded`` refer to it, with the child rows that use each.

    Any of them stops such a load; run this first to see what has to be loaded along.
    """
    parts = []
    for child, column, parent, _ in blocking_references(REFERENCES, loaded):
        names = [F.lit(value).alias(name) for name, value in (("child_table", child), ("child_column", column), ("parent_table", parent))]
        parts.append(read_table(spark, base_dir, child).agg(*names, F.count(column).alias("child_rows")))
    return C.union_all(parts) if parts else spark.createDataFrame([], "child_table string, child_column string, parent_table string, child_rows bigint")
