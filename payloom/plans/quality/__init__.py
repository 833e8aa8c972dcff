"""Pay table constraints, and data quality audits that detect violations before loading."""
