"""Data quality: generic checks, the per-model check suite, reconciliations and audits."""
