"""Management accounting reports: period end, cash, receivables and profit."""
