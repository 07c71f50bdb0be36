"""DataFrame operators: cleaning, RFM values and scores, reports, BI marts,
statistics, dashboard queries and models."""
