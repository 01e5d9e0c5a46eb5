"""Entity resolution and similarity matching for restaurants that share no key."""
