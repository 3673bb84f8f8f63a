"""DataFrame-to-DataFrame jobs: harvest judgement, store maintenance, warehouse, reports."""
