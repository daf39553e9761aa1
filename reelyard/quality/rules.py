"""Row-level validation rules, expressed as SQL conditions that are true on a violation."""

from reelyard.schema import TEXT, Field, Table


def column_size_sql(column: Field) -> str:
    """Return SQL for a string's length, or a number's digit count excluding the sign."""
    if column.type == TEXT:
        return f"length({column.name})"
    return f"length(CAST(abs(CAST({column.name} AS BIGINT)) AS STRING))"


def size_limited_columns(table: Table) -> dict[str, Field]:
    """Return the columns that have a size limit, keyed by rule name."""
    return {
        f"sz_{table.name}_{field.name}": field
        for field in table.fields
        if field.max_size
    }


def size_rules(table: Table) -> dict[str, str]:
    """Return conditions that match values exceeding their size limit. Nulls pass."""
    return {
        rule: (
            f"length({field.name}) > {field.max_size}"
            if field.type == TEXT
            else f"{field.name} NOT BETWEEN {1 - 10**field.max_size} AND {10**field.max_size - 1}"
        )
        for rule, field in size_limited_columns(table).items()
    }


def not_null_rules(table: Table) -> dict[str, str]:
    """Return conditions that match nulls in required columns. Empty strings pass."""
    required_columns = [field.name for field in table.fields if field.required]
    return {
        f"nn_{table.name}_{column}": f"{column} IS NULL" for column in required_columns
    }


def value_rules(table: Table) -> dict[str, str]:
    """Return conditions that match failed check constraints. Checks evaluating to null pass."""
    return {rule: f"NOT ({check})" for rule, check in table.checks.items()}


def row_rules(table: Table) -> dict[str, str]:
    """Return all not-null, size and check conditions, keyed by rule name."""
    return not_null_rules(table) | size_rules(table) | value_rules(table)


def null_key_condition(table: Table) -> str:
    """Return a condition that matches rows with a null in any primary key column."""
    return " OR ".join(f"{column} IS NULL" for column in table.key)


def rule_names(table: Table) -> list[str]:
    """Return the names of all primary key, unique, foreign key and row-level rules of a table."""
    fk_rules = [fk.rule for fk in table.foreign_keys]
    return [table.key_rule, *table.unique, *fk_rules, *row_rules(table)]
