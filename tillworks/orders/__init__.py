"""The order system: order and item facts, and the management reports built on them."""
