"""Month-end close over the full history: trial balance, accruals and the consolidated group result."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import month_start
from quaybook.functions.ledger import (
    LEDGER_CURRENCY,
    PAYABLE,
    RECEIVABLE,
    UNMAPPED_MARKER,
    in_ledger,
    ledger_tax_code,
)
from quaybook.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    divide_rounded,
    apply_exchange_rate,
    total,
)
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.audit.reconciliation import explode_charge_sides
from quaybook.plans.ledger.documents import ledger_accounts, join_document_lines
from quaybook.plans.ledger.export_codes import export_codes
from quaybook.plans.ledger.rates import add_market_rate, market_rate_timeline
from quaybook.plans.sheets.charges import join_shipment
from quaybook.sources.schemas import RATE
from quaybook.sources.scratch import materialize, resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VersionedTable

SUSPENSE = "SUSPENSE"

_ACCOUNT_KEYS = ("ah_gc", "account_kind", "account")
_TRANSLATED_AMOUNT_TYPE = "decimal(38,2)"


class UnbalancedJournalError(RuntimeError):
    """Raised when the journal entries written for a document do not sum to zero."""


def _posted_documents(tables: Tables) -> DataFrame:
    posted = tables.documents.filter(
        in_ledger(PAYABLE, RECEIVABLE) & all_not_null("ah_gc", "ah_postdate")
    )
    return posted.withColumn("post_month", month_start("ah_postdate"))


def _choose_by_ledger(payable: str, receivable: str) -> Column:
    return F.when(in_ledger(PAYABLE), F.col(payable)).otherwise(F.col(receivable))


def journal_entries(tables: Tables) -> DataFrame:
    """Build the non-zero charge, tax and party journal entries for every posted line. Debits are positive.

    Entries with a missing or unmapped account are posted to ``SUSPENSE`` so that the journal still balances.
    """
    lines = join_document_lines(
        tables, lookup_join(_posted_documents(tables), ledger_accounts(tables), "ah_oh")
    )
    lines = lookup_join(
        lookup_join(lines, export_codes(tables), "al_ac"),
        tables.tax_codes.toDF("al_at", "at_code"),
        "al_at",
    )
    net = zero_if_null("al_lineamount")
    tax = zero_if_null("al_gstvat")

    def build_entry(kind: str, account: Column, amount: Column) -> Column:
        resolved_account = F.when(
            ~account.isin("", UNMAPPED_MARKER), account
        ).otherwise(SUSPENSE)
        return F.struct(
            *alias_columns(
                account_kind=F.lit(kind),
                account=resolved_account,
                amount=amount.cast(TOTAL_TYPE),
            )
        )

    entries = F.array(
        build_entry("charge", _choose_by_ledger("ap_code", "ar_code"), -net),
        build_entry("tax", ledger_tax_code(), -tax),
        build_entry(
            "party",
            _choose_by_ledger("payable_account", "receivable_account"),
            net + tax,
        ),
    )
    return lines.select(
        "ah_gc", "post_month", "ah_pk", "al_pk", F.inline(entries)
    ).filter("amount != 0")


def _with_running_balances(
    rows: DataFrame, keys: tuple[str, ...], month: str, added: str, taken: str
) -> DataFrame:
    """Add ``opening`` and ``closing`` balances. Each window partition holds one row per month."""
    net_change = F.col(added) - F.col(taken)
    rows = rows.withColumn(
        "closing", F.sum(net_change).over(Window.partitionBy(*keys).orderBy(month))
    )
    return rows.withColumn("opening", F.col("closing") - net_change)


def monthly_trial_balance(
    spark: SparkSession, source: Source, journal: str | None = None
) -> DataFrame:
    """Write the journal, validate that every document balances, and derive each company's monthly trial balance.

    Starting from its first entry, an account appears in every month in which its company has entries.
    """
    table = VersionedTable(spark, resolve_output_folder(spark, journal, "journal"))
    draft = table.write_draft(journal_entries(open_tables(spark, source)))
    if (
        unbalanced := table.read_draft(draft)
        .groupBy("ah_pk")
        .agg(F.sum("amount").alias("off"))
        .filter("off != 0")
        .first()
    ):
        raise UnbalancedJournalError(
            f"the entries of document {unbalanced['ah_pk']} are off by {unbalanced['off']}"
        )
    table.commit(draft, replacing=table.manifest.folders)

    amount = F.col("amount")
    month = F.col("post_month")
    side_totals = alias_columns(
        debit=total(amount, amount > 0), credit=total(-amount, amount < 0)
    )
    movements = materialize(
        table.read().groupBy(*_ACCOUNT_KEYS, month).agg(*side_totals)
    )
    company_months = movements.groupBy("ah_gc").agg(
        F.collect_set(month).alias("months")
    )
    accounts = lookup_join(
        movements.groupBy(*_ACCOUNT_KEYS).agg(F.min(month).alias("since")),
        company_months,
        "ah_gc",
    )
    reporting_months = F.filter("months", lambda m: m >= F.col("since"))
    account_months = accounts.select(
        *_ACCOUNT_KEYS, F.explode(reporting_months).alias("post_month")
    )
    account_months = account_months.join(
        movements, [*_ACCOUNT_KEYS, "post_month"], "left"
    )
    account_months = account_months.withColumns(
        {side: zero_if_null(side).cast(TOTAL_TYPE) for side in ("debit", "credit")}
    )
    balances = _with_running_balances(
        account_months, _ACCOUNT_KEYS, "post_month", "debit", "credit"
    )
    return balances.select(
        *_ACCOUNT_KEYS, month, "opening", "debit", "credit", "closing"
    )


def accrual_movements(tables: Tables) -> DataFrame:
    """Compute ``accrued`` and ``released`` amounts and remaining ``open_sides`` per job, company, side and ``month``.

    A charge side (cost or sell) that is unposted at the end of its shipment's departure month is accrued in that month
    and released in the month it is posted.
    """
    posted_lines = join_document_lines(tables, tables.documents).select(
        "al_pk", month_start("ah_postdate").alias("posted")
    )
    sides = tables.charges.select("jr_jh", "jr_gc", explode_charge_sides()).filter(
        "amount != 0"
    )
    sides = sides.withColumn(
        "side", F.when(F.col("side") == PAYABLE, "cost").otherwise("sell")
    )
    keys = ("jr_jh", "jr_gc", "side")
    side_totals = (
        lookup_join(sides, posted_lines, "al_pk")
        .groupBy(*keys, "posted")
        .agg(*alias_columns(amount=total("amount"), n=F.count("*")))
    )
    departures = tables.shipments.filter(all_not_null("js_e_dep")).select(
        "js_pk", month_start("js_e_dep").alias("left")
    )
    accrued = join_shipment(tables, side_totals, departures).filter(
        "posted IS NULL OR posted > left"
    )
    deltas = F.array(
        F.struct(*alias_columns(month="left", step="n")),
        F.struct(*alias_columns(month="posted", step=-F.col("n"))),
    )
    delta = F.col("step")
    movements = (
        accrued.select(*keys, "amount", F.inline(deltas))
        .filter(all_not_null("month"))
        .groupBy(*keys, "month")
        .agg(
            *alias_columns(
                accrued=total("amount", delta > 0),
                released=total("amount", delta < 0),
                new_sides=F.sum(delta),
            )
        )
    )
    # Each window partition holds one row per month.
    return movements.withColumn(
        "open_sides",
        F.sum("new_sides").over(Window.partitionBy(*keys).orderBy("month")),
    )


def accrual_roll_forward(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write each job's accruals and releases, and roll forward each company's accrued cost and revenue."""
    table = VersionedTable(spark, resolve_output_folder(spark, folder, "accruals"))
    table.replace(accrual_movements(open_tables(spark, source)))
    is_open = F.col("open_sides") > 0
    was_open = F.col("open_sides") > F.col("new_sides")
    open_jobs_delta = F.sum(is_open.cast("int") - was_open.cast("int"))
    keys = ("jr_gc", "side")
    aggregates = alias_columns(
        accrued=total("accrued"), released=total("released"), opened=open_jobs_delta
    )
    balances = _with_running_balances(
        table.read().groupBy(*keys, "month").agg(*aggregates),
        keys,
        "month",
        "accrued",
        "released",
    )
    open_jobs = F.sum("opened").over(Window.partitionBy(*keys).orderBy("month"))
    return balances.select(
        *keys,
        "month",
        "opening",
        "accrued",
        "released",
        "closing",
        open_jobs.alias("open_jobs"),
    )


def monthly_rates(tables: Tables, months: DataFrame) -> DataFrame:
    """Return the average and last of the positive start-of-day market rates per ``currency`` and ``post_month``."""
    days = F.explode(
        F.sequence("post_month", F.last_day("post_month")).cast("array<timestamp_ntz>")
    )
    daily_rates = add_market_rate(
        months.withColumn("ah_postdate", days),
        market_rate_timeline(tables),
        LEDGER_CURRENCY,
    )
    average_rate = divide_rounded(
        F.sum("todays_rate"), F.count("*").cast("decimal(2,0)"), RATE.scale
    )
    aggregates = alias_columns(
        average_rate=average_rate.cast(RATE),
        closing_rate=F.max_by("todays_rate", "ah_postdate"),
    )
    return (
        daily_rates.filter("todays_rate > 0").groupBy(*months.columns).agg(*aggregates)
    )


def group_consolidated_result(spark: SparkSession, source: Source) -> DataFrame:
    """Report each company's monthly revenue and cost by charge group in ringgit, with consolidated group totals.

    Both are translated at the month's average rate; ``translation_difference`` is the adjustment to the closing rate.
    Lines in a month with no rate are counted as untranslated. Group total rows have a null company and null rates.
    """
    tables = open_tables(spark, source)
    currencies = tables.companies.select(
        *alias_columns(ah_gc="gc_pk", books="gc_rx_nklocalcurrency")
    )
    charge_groups = tables.charge_codes.select(
        *alias_columns(al_ac="ac_pk", charge_group="ac_chargegroup")
    )
    lines = lookup_join(
        join_document_lines(
            tables, lookup_join(_posted_documents(tables), currencies, "ah_gc", "inner")
        ),
        charge_groups,
        "al_ac",
    )
    sales, purchases = (
        total("al_lineamount", in_ledger(ledger)) for ledger in (RECEIVABLE, PAYABLE)
    )
    keys = ["ah_gc", "post_month", "charge_group"]
    rate_keys = ["currency", "post_month"]
    local_totals = lines.groupBy(*keys, F.col("books").alias("currency"))
    local_totals = materialize(
        local_totals.agg(
            *alias_columns(sold=sales, bought=purchases, lines=F.count("*"))
        )
    )

    sales = F.col("sold")
    purchases = F.col("bought")
    average_rate = F.col("average_rate")
    translated_amounts = {
        "revenue": apply_exchange_rate(sales, average_rate, 2),
        "cost": apply_exchange_rate(-purchases, average_rate, 2),
        "translation_difference": apply_exchange_rate(
            sales + purchases, (F.col("closing_rate") - average_rate).cast(RATE), 2
        ),
    }
    company_results = lookup_join(
        local_totals,
        monthly_rates(tables, local_totals.select(*rate_keys).distinct()),
        rate_keys,
    ).select(
        *keys,
        "average_rate",
        "closing_rate",
        *(
            amount.cast(_TRANSLATED_AMOUNT_TYPE).alias(name)
            for name, amount in translated_amounts.items()
        ),
        F.when(average_rate.isNull(), F.col("lines"))
        .otherwise(0)
        .alias("untranslated_lines"),
    )
    aggregates = [
        zero_if_null(F.sum(name)).alias(name)
        for name in (*translated_amounts, "untranslated_lines")
    ]
    return company_results.unionByName(
        company_results.groupBy(*keys[1:]).agg(*aggregates), allowMissingColumns=True
    )
