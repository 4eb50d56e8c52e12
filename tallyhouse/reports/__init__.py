"""Reports on the warehouse.

``source`` is a folder of raw scans or a warehouse. A few reports need fields that the warehouse
doesn't store. These require raw scans, as noted in their docstrings.
"""
