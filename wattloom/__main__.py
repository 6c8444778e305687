from wattloom.cli import main

raise SystemExit(main())
