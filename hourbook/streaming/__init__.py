"""Streaming jobs that process files as they arrive and keep a store's tables up to date.

They take the same arguments as batch jobs, plus ``pace``. None uses a watermark, so late data is
never dropped. Results do not depend on delivery order, batch boundaries or restarts, except that
a sync cannot roll back a fetch whose failed page arrives after its other pages were merged.
"""
