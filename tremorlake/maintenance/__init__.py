"""Jobs that validate, repair and reorganise existing tables."""
