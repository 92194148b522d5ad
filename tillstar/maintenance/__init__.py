"""Jobs that repair, reorganise and export a loaded star schema."""
