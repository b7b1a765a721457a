"""SQL fragments shared by the queries' DuckDB statements."""


def number(column: str) -> str:
    """Build SQL that parses a string column as a double, or null if invalid."""
    value = f"try_cast(trim({column}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND abs({value}) < 1e12 THEN {value} END"


def truncate_to_integer(column: str) -> str:
    """Build SQL that parses a string column as an integer truncated toward zero, or null if invalid."""
    return f"trunc({number(column)})::BIGINT"


def total(amount: str, condition: str = "true") -> str:
    """Build SQL for the exact sum of the amounts matching ``condition``, or 0 if there are none."""
    return f"coalesce(sum(({amount})::DECIMAL(30, 6)) FILTER ({condition}), 0)::DOUBLE"


def counts_per_side(prefix: str, condition: str) -> str:
    """Build SQL that counts matching legs as ``<prefix>_send_count`` and ``<prefix>_recv_count``."""
    return ", ".join(
        f"count(*) FILTER (side = '{side}' AND {condition}) AS {prefix}_{side}_count"
        for side in ("send", "recv")
    )


def ledger_views(
    source: str = "acct_transaction", skip_unreadable: bool = False
) -> str:
    """Build the ``typed``, ``flagged``, ``legs`` and ``types`` CTEs.

    Nulls are preserved in the ``amount``, ``day`` and ``clock`` columns.
    """
    return f"""
typed AS (
    SELECT * EXCLUDE (txn_amt, txn_date, txn_time), txn_time AS time_text,
           {"amount" if skip_unreadable else "coalesce(amount, 0)"} AS txn_amt,
           coalesce(day, 0) AS txn_date, coalesce(clock, 0) AS txn_time
    FROM (SELECT *, {number("txn_amt")} AS amount, {truncate_to_integer("txn_date")} AS day,
                 {truncate_to_integer("txn_time")} AS clock
          FROM {source})
), flagged AS (
    SELECT *, floor(txn_time / 10000)::BIGINT AS txn_hour, txn_hour >= 22 OR txn_hour <= 6 AS is_night,
           (txn_date % 7 + 7) % 7 >= 5 AS is_weekend, is_self_txn IS NOT DISTINCT FROM 'Y' AS is_self,
           from_acct_type IS NOT DISTINCT FROM '02' AS from_other_bank,
           to_acct_type IS NOT DISTINCT FROM '02' AS to_other_bank,
           currency_type IS DISTINCT FROM 'TWD' AS is_foreign, txn_amt > 2 * ledger_mean AS is_large,
           txn_amt < ledger_mean / 10 {"" if skip_unreadable else "OR txn_amt < 1e-9"} AS is_small
    FROM (SELECT *, (SELECT {total("txn_amt")} / count(txn_amt) FROM typed) AS ledger_mean FROM typed)
), legs AS (
    SELECT from_acct AS acct, 'send' AS side, to_acct AS peer, from_acct_type AS own_type,
           to_acct_type AS peer_type, *
    FROM flagged WHERE from_acct IS NOT NULL
    UNION ALL
    SELECT to_acct, 'recv', from_acct, to_acct_type, from_acct_type, * FROM flagged WHERE to_acct IS NOT NULL
), types AS (
    SELECT acct, printf('%02d', min(coalesce({truncate_to_integer("own_type")}, 99)) FILTER (own_type IS NOT NULL))
           AS acct_type
    FROM legs GROUP BY acct
)"""


LEDGER_VIEWS = ledger_views()

ALERTED = "(SELECT acct FROM acct_alert WHERE acct IS NOT NULL)"
WATCHED = "(SELECT acct FROM acct_predict WHERE acct IS NOT NULL)"
KNOWN_ACCOUNTS = f"(SELECT acct FROM legs UNION {ALERTED} UNION {WATCHED})"

ALERT_DAYS = f"""(
    SELECT acct, min({truncate_to_integer("alert_date")}) AS alert_day FROM acct_alert
    WHERE acct IS NOT NULL GROUP BY acct HAVING alert_day IS NOT NULL
)"""
