"""Query plans for the printed shipment sheet: header, charges, subtotals and grand totals."""
