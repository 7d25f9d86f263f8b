"""Plans that combine operators: the flow report, batch jobs and the named queries."""
