"""DataFrame operators of the billing chain, its reports and analytics."""
