"""Notice selection rules and letter templates."""

from dataclasses import dataclass, replace
from decimal import Decimal
from string import Template

# Notice types.
BILL = "L1"
PICKUP = "HL"
OVERDUE = "O2"
REMINDER = "O1"
# Notice types printed as letters, in the order of the print batch's sections.
LETTER_TYPES = (BILL, PICKUP, OVERDUE)


@dataclass(frozen=True)
class NoticeRules:
    """Configuration for selecting unprinted notices, eligible recipients and accounts to refer."""

    print_delivery: str = "P"
    unprocessed: str = "N"
    exempt_borrower_types: tuple[int, ...] = (12, 14)

    # Minimum balance for referral to the collection agency, and the grace period after the last bill.
    referral_cents: int = 7_500
    referral_days: int = 7


@dataclass(frozen=True)
class LetterTemplate:
    """Static text for one letter type."""

    heading: str
    introduction: str
    date_label: str
    warning: str = ""


@dataclass(frozen=True)
class Stationery:
    """Static text for all letters. Branches without a street address fall back to head office.

    In the bill's warning, ``$days`` and ``$balance`` are placeholders for the referral terms.
    """

    library_name: str = "Public Library"
    head_office_address: tuple[str, ...] = ("1 Main St", "Central ZZ 00100")
    head_office_contact: str = "Head office at 555-0100"
    greeting: str = "Dear"
    cost_label: str = "Cost to replace:"
    pickup_label: str = "Collect from:"
    contact_label: str = "Questions? Please contact"
    sign_off: str = "Thank you for using your library."

    bill: LetterTemplate = LetterTemplate(
        heading="BILL FOR UNRETURNED ITEMS",
        introduction=(
            "The items below have not come back despite our reminders, so we have charged their\n"
            "cost to your account. You can borrow again once they are returned or paid for."
        ),
        date_label="Was due:",
        warning=(
            "Please settle this bill now. After $days days we pass balances of $balance or more\n"
            "to a collection agency."
        ),
    )
    pickup: LetterTemplate = LetterTemplate(
        heading="READY FOR YOU TO COLLECT",
        introduction="The items you reserved have arrived. Please bring your library card.",
        date_label="Kept for you until:",
    )
    overdue: LetterTemplate = LetterTemplate(
        heading="ITEMS PAST THEIR DUE DATE",
        introduction="Our records show that the items below are late. Please return or renew them.",
        date_label="Was due:",
        warning="If they stay out, we will bill you for their replacement and suspend your card.",
    )

    def under(self, rules: NoticeRules) -> "Stationery":
        """Return a copy with the referral terms from ``rules`` substituted into the bill's warning."""
        dollars = Decimal(rules.referral_cents) / 100
        substitutions = {"days": rules.referral_days, "balance": f"${dollars:.2f}"}
        warning = Template(self.bill.warning).safe_substitute(substitutions)
        return replace(self, bill=replace(self.bill, warning=warning))
