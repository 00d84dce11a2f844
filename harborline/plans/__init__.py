"""The auto-insurance warehouse, composed from the generic operators.

One module per feed (customers, policy, cars, sales, claims) holds its silver
projection, expectations, quarantine conditions and issue rules; the other modules
build the gold layer, scores, KPIs, reports, search and monitoring views.
"""
