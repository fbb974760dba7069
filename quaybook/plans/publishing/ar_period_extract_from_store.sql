FROM ${ar_extract_for_debtor_period}
