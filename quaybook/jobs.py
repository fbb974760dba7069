"""Registry of jobs by name. Each job takes a session and a source, followed by options that all have defaults."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaybook.models import (
    anomalies,
    coding,
    forecast,
    freight_cost,
    late_arrivals,
    segments,
)
from quaybook.plans.audit import (
    export_checks,
    integrity,
    mapping,
    numbering,
    rate_checks,
    reconciliation,
    sampling,
)
from quaybook.plans.finance import (
    cash,
    closing,
    costs,
    debtors,
    period_end,
    profit,
    revaluation,
)
from quaybook.plans.ledger import collation, documents, export_codes, extracts, rates
from quaybook.plans.network import clusters, trade
from quaybook.plans.pricing import billing_patterns, prices
from quaybook.plans.publishing import (
    archive,
    backfill,
    company_reports,
    ledger_periods,
    lookup_indexes,
    monthly_files,
    report_set,
    restatement,
    shipment_lookup,
)
from quaybook.plans.sheets import charge_sheet, charges, header, rate_slots, totals
from quaybook.plans.shipments import (
    cargo,
    consols,
    custom_fields,
    geography,
    parties,
    schedules,
)
from quaybook.plans.sketches import estimates
from quaybook.sources import loading
from quaybook.streaming import job_costing, ledger

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        extracts.ap_master_extract,
        extracts.ar_master_extract,
        extracts.ar_extract_for_debtor_period,
        extracts.ap_extract_for_creditor_period,
        collation.ap_extract_collation_diff,
        documents.document_accounts_and_terms,
        documents.document_company_data,
        export_codes.ledger_line_export_codes,
        rates.ledger_line_conversion,
        rates.ledger_line_market_rate,
        charge_sheet.shipment_charge_sheet,
        charge_sheet.charge_sheet_first_consol,
        charge_sheet.charge_sheet_for_one_shipment,
        charge_sheet.charge_sheet_for_requested_shipments,
        charges.charge_parties_and_invoices,
        charges.charge_description_parts,
        header.shipment_header_sheet,
        header.header_sheet_for_one_shipment,
        rate_slots.job_rate_slots,
        totals.charge_group_subtotals,
        cargo.shipment_cargo_measures,
        cargo.shipment_container_summary,
        cargo.consol_load_summary,
        cargo.daily_cargo_in_transit,
        consols.shipment_consol_routing,
        consols.consol_main_transport,
        consols.mixed_transport_audit,
        custom_fields.shipment_custom_fields,
        custom_fields.commercial_invoice_reuse,
        geography.active_shipment_geography,
        parties.shipment_parties,
        schedules.consol_leg_breaks,
        schedules.carrier_schedule_reliability,
        loading.load_source_tables,
        archive.shipment_sheet_archive,
        company_reports.all_company_reports,
        backfill.charge_sheet_restartable_backfill,
        monthly_files.ledger_export_monthly_files,
        shipment_lookup.shipment_lookup_store,
        shipment_lookup.charge_sheet_from_store,
        shipment_lookup.header_sheet_from_store,
        shipment_lookup.shipment_reference_index,
        lookup_indexes.lookup_index_entries,
        lookup_indexes.charge_sheet_from_indexes,
        ledger_periods.ledger_period_store,
        ledger_periods.ap_extract_from_store,
        ledger_periods.ar_period_extract_from_store,
        report_set.four_report_set,
        restatement.export_restatement,
        export_checks.unsigned_payables_overstatement,
        export_checks.missing_account_worklist,
        export_checks.unbalanced_export_lines,
        integrity.orphan_reference_audit,
        integrity.ledger_extract_completeness,
        integrity.misleading_sheet_audit,
        mapping.unmapped_charge_worklist,
        mapping.charge_map_rule_usage,
        numbering.duplicate_payable_invoices,
        numbering.invoice_number_gaps,
        rate_checks.job_rate_conflicts,
        rate_checks.missing_rate_proposals,
        rate_checks.ambiguous_market_rates,
        rate_checks.market_rate_gap_periods,
        reconciliation.charge_ledger_reconciliation,
        reconciliation.credit_note_matching,
        sampling.monetary_unit_audit_sample,
        cash.weekly_due_schedule,
        cash.partner_netting,
        costs.top_creditors_by_charge_group,
        costs.consol_freight_allocation,
        debtors.debtor_running_statement,
        debtors.debtor_revenue_concentration,
        debtors.debtor_cohort_retention,
        closing.monthly_trial_balance,
        closing.group_consolidated_result,
        closing.accrual_roll_forward,
        revaluation.foreign_accrual_revaluation,
        period_end.monthly_tax_return,
        period_end.fx_rate_variance,
        period_end.unposted_charge_ageing,
        period_end.late_posting_matrix,
        profit.job_profit,
        profit.trade_lane_profit_rollup,
        profit.sales_rep_monthly_revenue,
        billing_patterns.missed_charge_candidates,
        billing_patterns.frequent_charge_bundles,
        prices.described_price_audit,
        prices.creditor_price_history,
        prices.cost_amount_outliers,
        clusters.shipment_consol_clusters,
        clusters.organisation_duplicate_clusters,
        clusters.similar_organisation_names,
        trade.port_fastest_routes,
        trade.trading_partner_rank,
        estimates.approx_lane_shipper_counts,
        estimates.approx_line_amount_percentiles,
        estimates.approx_frequent_line_texts,
        job_costing.stream_shipment_totals,
        job_costing.stream_current_job_rates,
        ledger.stream_ar_export,
        ledger.stream_daily_posting_counts,
        ledger.stream_document_totals,
        ledger.stream_duplicate_invoice_alerts,
        anomalies.unusual_payable_scores,
        coding.charge_group_classifier,
        coding.export_code_suggestions,
        forecast.lane_volume_forecast,
        freight_cost.shipment_cost_estimate,
        late_arrivals.late_arrival_risk,
        segments.debtor_segments,
    )
}
