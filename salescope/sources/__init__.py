"""Table loaders, workbook ingest, manifest audit, CSV export and storage of
models and run tables."""
