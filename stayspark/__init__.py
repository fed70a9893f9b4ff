"""stayspark: lodging reservation analytics on Spark DataFrames.

Loads and validates the property, room, guest, booking, service and payment
tables; answers availability, revenue and loyalty questions; prices bookings
in bulk with exact decimals; and turns batch or streaming change feeds into
new table versions plus audit and rejected records.
"""

from stayspark.tables import Tables

__all__ = ["Tables"]
