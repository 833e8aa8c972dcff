"""Standard reports: six preset queries, the dashboard and the employee directory."""
