"""Assignment of won deals to account managers.

A *request* identifies a deal and its candidate managers. Soft workload constraints filter the
candidates, and a deterministic pseudorandom draw selects one of those remaining.
"""
