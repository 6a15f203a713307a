"""Jobs: bronze landing, silver refresh, gold build, full refresh, SQL reports."""
