"""Reports on field sales of gas cylinders.

An *asset* is a vehicle, a *terminal* is the depot where a trip was loaded, and a *visit* is one sale.
A *refill* is a cylinder sold in exchange for an empty one; an *outright* is sold without an exchange.
*Drop size* is cylinders per visit, *time in market* is the time between a day's first and last sale,
and *run rate* is the cumulative total. ``total_sales`` is always a cylinder count, never revenue.
"""
