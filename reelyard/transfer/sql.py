"""Reference queries in DuckDB SQL that the tests compare the transfer jobs' output against."""

from reelyard.schema import MOMENT, TABLES, TEXT, Field, Table


def _literal_sql(column: Field) -> str:
    if column.type == TEXT:
        non_null_sql = (
            f"chr(39) || replace({column.name}, chr(39), chr(39) || chr(39)) || chr(39)"
        )
    elif column.type == MOMENT:
        pattern = "TO_DATE(''%Y-%m-%d %H:%M:%S'',''YYYY-MM-DD HH24:MI:SS'')"
        non_null_sql = f"strftime({column.name}, '{pattern}')"
    else:
        non_null_sql = f"{column.name}::TEXT"
    return f"coalesce({non_null_sql}, 'NULL')"


def _insert_blocks_sql(table: Table) -> str:
    order_by = ", ".join(f"{column} NULLS LAST" for column in table.columns)
    return f"""
SELECT '{table.name}' AS table_name, (place - 1) // 200 + 1 AS block_no, count(*)::INT AS row_count,
       block_no % 100 = 0 OR max(place) = max(total) AS commit_after,
       concat_ws(chr(10), 'INSERT ALL', string_agg(line, chr(10) ORDER BY place),
                 'SELECT * FROM dual;') AS sql_text
FROM (SELECT row_number() OVER (ORDER BY {order_by}) AS place, count(*) OVER () AS total,
             '  INTO {table.name} ({", ".join(table.columns)}) VALUES ('
             || concat_ws(', ', {", ".join(map(_literal_sql, table.fields))}) || ')' AS line
      FROM {table.name})
GROUP BY block_no
"""


EXPORT_DUMP_SQL = "UNION ALL".join(map(_insert_blocks_sql, TABLES.values()))

DATABASE_ROUND_TRIP_SQL = "SELECT * FROM watch_history"
