"""Domain values the shop's data follows.

Status and role spellings are matched exactly unless a report says
otherwise; each report names the set it uses so that the differing rules
of the shop's reports stay visible side by side.
"""

# Order statuses the shop accepts on a status change (payment or pickup).
VALID_ORDER_STATUSES = (
    "Paid", "Processing", "Cancelled", "Preparing", "On Delivery",
    "Claimed", "Refunded", "Paid (Discounted)", "Discounted",
)

# Account roles currently in use; 'editor' and 'viewer' are retired.
ACTIVE_ROLES = ("SUPER_ADMIN", "admin", "accountant", "warehouse", "customer")
DEFAULT_ROLE = "customer"

# Statuses that count as a completed sale for the best-seller report.
BEST_SELLER_STATUSES = ("Paid", "Claimed", "Completed")
# Statuses whose orders add to revenue shown on the order tile for a day.
TODAY_REVENUE_STATUSES = ("Paid", "Claimed")
# Statuses rolled into daily history at month end (exact spelling).
MONTH_CLOSE_STATUSES = ("Paid", "Paid (Discounted)")
# Statuses the daily sales job books, compared ignoring case.
DAILY_SALES_STATUSES_LOWER = ("paid", "paid (discounted)")
# Statuses counted as paid spend per customer, after trim and lower case.
CUSTOMER_PAID_STATUSES_LOWER = ("paid", "paid (discounted)", "claimed", "completed")
# Payment statuses after which an order is open no more.
CLOSED_STATUSES = ("Claimed", "Cancelled")
# Payment statuses that make an order final for cancellation.
FINAL_STATUSES = ("Cancelled", "Claimed")

# Roles allowed to delete orders, and to add or remove discounts.
ORDER_DELETE_ROLES = ("admin", "SUPER_ADMIN", "accountant")
DISCOUNT_ROLES = ("admin", "SUPER_ADMIN", "warehouse")
ADMIN_ROLE = "admin"

# Defaults used when a value is missing on a report row.
PICKUP_STATUS_DEFAULT_LIST = "Processing"
PICKUP_STATUS_DEFAULT_USER = "Preparing"
GUEST_CUSTOMER = "Guest Customer"
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_PRODUCT = "Unknown Product"
DEFAULT_VARIANT_NAME = "Default"
DEFAULT_SKU = "default"

# Currency sign for money text.
CURRENCY_SIGN = "₱"
