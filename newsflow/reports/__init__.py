"""Dashboard metrics and reports, built from silver rows that are stored or derived on the fly."""
