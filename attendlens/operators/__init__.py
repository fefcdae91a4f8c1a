"""DataFrame -> DataFrame operators: staging, links, facts, marts, review, checks."""
