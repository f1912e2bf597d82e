"""DataFrame-to-DataFrame operators of the KPI refresh and its reports."""
