"""Standard SQL reports and ad hoc SQL queries over the raw shop tables."""
