"""Revenue pacing: compare a month with the best prior year, the budget and a forecast.

A *series* is one metric for one market, with one row per date. Its size is therefore bounded by the
calendar regardless of the number of markets, and these transformations share a single shuffle by
market. Months are passed as the date of their first day.
"""
