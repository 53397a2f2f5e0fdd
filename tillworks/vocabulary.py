"""Business labels and reference values."""

# Allowed labels for till transactions, each mapped to its typical percentage of sales.
CATEGORIES = {
    "Electronics": 20,
    "Groceries": 25,
    "Clothing": 15,
    "Home & Garden": 12,
    "Health & Beauty": 12,
    "Sports": 10,
    "Automotive": 6,
}
REGIONS = {
    "Greater Accra": 35,
    "Ashanti": 25,
    "Western": 15,
    "Eastern": 12,
    "Northern": 8,
    "Volta": 5,
}
CHANNELS = {"In-Store": 35, "Online": 30, "Mobile App": 25, "Agent": 10}
PAYMENT_METHODS = {"MoMo": 45, "Cash": 25, "Card": 20, "Bank Transfer": 10}

SALE_LABELS = {
    "category": CATEGORIES,
    "region": REGIONS,
    "channel": CHANNELS,
    "payment_method": PAYMENT_METHODS,
}

# Dimension columns used to group revenue in summaries and on the live KPI board.
DIMENSIONS = ("category", "region", "channel")

# Order statuses.
COMPLETED = "Completed"
RETURNED = "Returned"
PENDING = "Pending"

# Placeholder IDs that the tills and the order system use for anonymous customers.
WALK_IN_CUSTOMER = "CUST0000001"
WALK_IN_ACCOUNT = 1
