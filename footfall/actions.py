"""Constants for the `event_action` values that jobs depend on."""

ITEM_VIEW = "item_view"
CART_ADD = "cart_add"
CHECKOUT = "checkout"
PAYMENT = "order_paid"
PROMOTION = "promo_open"
ACCOUNT_DELETION = "account_delete"

PURCHASE_FUNNEL = (ITEM_VIEW, CART_ADD, CHECKOUT, PAYMENT)
