"""Read-only reports on ratings, cuisines, dishes, costs, services and reach."""
