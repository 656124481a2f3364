"""Label values used in source tables and reports. Comparisons always use exact string matching."""

# Source labels: tenure, status, new_active_status and payment_classification.
OUTRIGHT_PLAN = "Outright plan"
PAID_OFF = "PAIDOFF"
REPOSSESSED = "REPOSSESSED"
ACTIVE = "Active"
LOST = "Lost"
REPAYMENT_CLASSES = ("Repayment", "Check")
INITIAL_PAYMENT = "Initial Payment"
REFUND = "Refund"
VOUCHER = "Voucher"

# payment_status: whether all periods started so far have been paid.
UP_TO_DATE = "Yes"
BEHIND = "No"

# current_payment_status: the contract's repayment behaviour during the month.
ONTIME_REPAYMENT = "Ontime Repayment"
DELAYED_REPAYMENT = "Delayed Repayment"
DEFAULTER = "Defaulter"
REVISED_ANNIVERSARY = "Revised Anniversary"

# monthly_collection_status and final_collection_status: the month classified by days past due.
ONTIME = "Ontime"
MINOR_DELAY = "1-5days Delay"
LATE_PAID = "> 5days Delay Paid"
LATE_UNPAID = "> 5days Delay Unpaid"
UNPAID = "Unpaid"
NOT_DUE = "Not due"

# own_status: whether the customer owns the unit or is still leasing to own.
OWNER = "Owner"
LEASING = "LTO"
