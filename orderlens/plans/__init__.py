"""End-to-end plans: the fact build, cleaning, upserts, the study and the dashboards."""
