"""Pay analyses: title history, bonus trends, salary distribution and duplicate worker detection."""
