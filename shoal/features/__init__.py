"""Feature tables: one row per product, supplier, country, customer or order.

Distinct counts use two-stage aggregation, grouping first with the counted column and then without it. Both
stages aggregate map-side before the shuffle, so a hot product or a very large order never overloads one task.
Distinct order counts per product and supplier gain little from map-side aggregation. Their partition count
scales with the number of order lines, and hot products and suppliers are salted across several partitions.
"""
