"""Revenue and VAT reports. Totals sum rounded line values, so they reconcile with the exports."""
