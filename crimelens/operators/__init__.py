"""DataFrame operators: the base join, KPIs, series, checks, spatial and approximate jobs."""
